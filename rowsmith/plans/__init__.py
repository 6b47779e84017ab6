"""The jobs and reports, each a function over DataFrames plus a ``run_<name>(spark, tables_dir)``
entry point; ``*.sql`` files beside them state the same results in SQL for the tests."""
