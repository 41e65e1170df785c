"""Staff and department analyses.

``employees`` (name, age, dep_id, gender, salary) has no id: repeated rows count
each time.  ``departments`` (id, name) is a small dimension; it is broadcast after a
size check, so the employee table is never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small, cogroup
from tidewater.operators.ranking import top_n_per_group
from tidewater.sources.files import read_json_lines
from tidewater.sources.tables import SCHEMAS, read_table

EMPLOYEE_JSON_SCHEMA = SCHEMAS["employees"]
DEPARTMENT_JSON_SCHEMA = SCHEMAS["departments"]


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _dep(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


def read_employees_json(spark: SparkSession, path: str) -> DataFrame:
    """Employee JSON lines with declared types; whole and fractional salaries both
    load as double."""
    return read_json_lines(spark, path, EMPLOYEE_JSON_SCHEMA)


def read_departments_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path, DEPARTMENT_JSON_SCHEMA)


def _departments(departments: DataFrame) -> DataFrame:
    return broadcast_if_small(departments.select(F.col("id").alias("dep_id"),
                                                 F.col("name").alias("department")))


def department_stats(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """For staff older than 20: mean salary, mean age and head count per department
    name and gender (gender taken as given; null is its own group)."""
    staff = employees.filter(F.col("age") > 20)
    joined = staff.join(_departments(departments), "dep_id")
    return joined.groupBy("department", "gender").agg(
        F.avg("salary").alias("avg_salary"), F.avg("age").alias("avg_age"),
        F.count("name").alias("count"))


def department_top_earners(employees: DataFrame, departments: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-paid employees of each department (salary desc, name asc, age
    desc nulls last); the per-department limit runs before the shuffle."""
    joined = employees.filter(F.col("salary").isNotNull()).join(_departments(departments), "dep_id")
    order = [F.desc("salary"), F.asc("name"), F.desc_nulls_last("age")]
    ranked = top_n_per_group(joined, ["department"], order, n)
    return ranked.select("department", F.col("rank").cast("int").alias("rank"), "name", "age",
                         "salary")


def department_cogroup(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department id on either side with the employee names and department names
    carrying it (sorted lists, empty when a side has none)."""
    return cogroup(employees.select("dep_id", "name"),
                   departments.select(F.col("id").alias("dep_id"), "name"),
                   "dep_id", "name", "name", "employees", "departments")


def department_coverage(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Head count per department, keeping empty departments and unmatched dep_ids.

    Employees are counted per dep_id first (map-side combined), so the full outer
    join only sees one row per dep_id.
    """
    counts = employees.groupBy("dep_id").agg(F.count(F.lit(1)).alias("staff"))
    deps = departments.select(F.col("id"), F.col("name").alias("department"))
    joined = counts.join(deps, counts["dep_id"] == deps["id"], "full")
    return joined.select(F.coalesce(F.col("id"), F.col("dep_id")).alias("dep_id"), "department",
                         F.coalesce(F.col("staff"), F.lit(0)).cast("long").alias("staff"))


def employee_dedupe(employees: DataFrame) -> DataFrame:
    """One row per distinct non-null name; the other columns come together from one of
    its rows (the smallest, so reruns agree)."""
    rest = F.min(F.struct("age", "dep_id", "gender", "salary")).alias("_r")
    return (employees.filter(F.col("name").isNotNull()).groupBy("name").agg(rest)
            .select("name", "_r.age", "_r.dep_id", "_r.gender", "_r.salary"))


# ------------------------------------------------------------------------------ jobs

def department_stats_job(spark, root):
    return department_stats(_emp(spark, root), _dep(spark, root))


def department_top_earners_job(spark, root):
    return department_top_earners(_emp(spark, root), _dep(spark, root))


def department_cogroup_job(spark, root):
    return department_cogroup(_emp(spark, root), _dep(spark, root))


def department_coverage_job(spark, root):
    return department_coverage(_emp(spark, root), _dep(spark, root))


def employee_dedupe_job(spark, root):
    return employee_dedupe(_emp(spark, root))


# ------------------------------------ expected results as DuckDB SQL (for tests)

DEPARTMENT_STATS_SQL = """
SELECT d.name AS department, e.gender, avg(e.salary) AS avg_salary, avg(e.age) AS avg_age,
       count(e.name) AS count
FROM employees e JOIN departments d ON e.dep_id = d.id
WHERE e.age > 20 GROUP BY d.name, e.gender
"""

DEPARTMENT_TOP_EARNERS_SQL = """
WITH j AS (SELECT d.name AS department, e.name, e.age, e.salary FROM employees e
           JOIN departments d ON e.dep_id = d.id WHERE e.salary IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY department
                                   ORDER BY salary DESC, name, age DESC NULLS LAST) AS rank
      FROM j)
SELECT department, CAST(rank AS INTEGER) AS rank, name, age, salary FROM r WHERE rank <= 3
"""

DEPARTMENT_COGROUP_SQL = """
WITH k AS (SELECT dep_id FROM employees UNION SELECT id FROM departments)
SELECT k.dep_id,
       coalesce((SELECT list(name ORDER BY name) FROM employees e
                 WHERE e.dep_id IS NOT DISTINCT FROM k.dep_id AND e.name IS NOT NULL),
                []::VARCHAR[]) AS employees,
       coalesce((SELECT list(name ORDER BY name) FROM departments d WHERE d.id = k.dep_id),
                []::VARCHAR[]) AS departments
FROM k
"""

DEPARTMENT_COVERAGE_SQL = """
WITH c AS (SELECT dep_id, count(*) AS staff FROM employees GROUP BY dep_id)
SELECT coalesce(d.id, c.dep_id) AS dep_id, d.name AS department, coalesce(c.staff, 0) AS staff
FROM c FULL OUTER JOIN departments d ON c.dep_id = d.id
"""
