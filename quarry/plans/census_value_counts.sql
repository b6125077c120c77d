-- Occurrences of every stored value of the nine text columns over both files.
WITH v AS (SELECT "column", value FROM (UNPIVOT (SELECT workclass, education, marital_status, occupation, relationship,
            race, sex, native_country, salary FROM census) ON workclass, education, marital_status, occupation,
            relationship, race, sex, native_country, salary INTO NAME "column" VALUE value))
SELECT "column", value, count(*) AS n FROM v GROUP BY 1, 2
