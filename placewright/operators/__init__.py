"""DataFrame-to-DataFrame operators, independent of where their input and output are stored."""
