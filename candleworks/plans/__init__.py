"""Jobs and reports, organized as one package per service.

In each package, DataFrame transformations contain the logic, while jobs take table locations and write the results.
`queries` runs both with default parameters on a directory of input tables; `queries_sql` provides the equivalent
DuckDB SQL used as a reference in tests.
"""
