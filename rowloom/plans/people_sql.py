"""DuckDB reference queries for ``people``."""

from rowloom.plans.shared_sql import as_int

CLEANED_COLUMNS = f"""
    {as_int("age")} AS age,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS gender,
    first_name || ' ' || last_name AS full_name
"""

PEOPLE_OVER_THIRTY = f"""
    SELECT *, avg(age) OVER () AS mean_age_all
    FROM (SELECT first_name, last_name, {as_int("age")} AS age FROM people)
    QUALIFY age > 30
"""
