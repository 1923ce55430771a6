"""Test helpers: builders for small inputs, and slow but simple reference implementations."""
