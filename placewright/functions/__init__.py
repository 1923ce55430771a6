"""Row-level rules, written as Spark SQL expressions.

Apart from the Arrow helpers in ``topology``, everything here returns SQL strings for ``selectExpr``,
``where`` or ``F.expr``. A string is sent to the JVM in one call, whereas building the same rules from
``Column`` objects takes thousands of Py4J calls and adds seconds to every plan.
"""
