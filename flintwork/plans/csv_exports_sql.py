"""DuckDB reference queries for the ``csv_exports`` jobs."""

_RECORDS_CTE = r"""
WITH numbered AS (
    SELECT file_name, unnest(found) AS record, generate_subscripts(found, 1) AS number
    FROM (SELECT file_name, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS found FROM csv_files)
), split AS (
    SELECT file_name, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM numbered WHERE number > 1
), records AS (
    SELECT file_name, fields[1] AS name, fields[2] AS age, fields[3] AS height, fields[4] AS note,
           len(fields) AS n_fields,
           if(regexp_full_match(age, ' *[+-]?[0-9]+ *'), try_cast(age AS BIGINT), NULL) AS age_number,
           if(regexp_full_match(height, ' *[+-]?[0-9]+ *'), try_cast(height AS BIGINT), NULL) AS height_number
    FROM split
)
"""

CSV_SCAN = _RECORDS_CTE + "SELECT file_name, name, age, height, note FROM records"

CSV_ADULTS_OVERWRITE = (
    _RECORDS_CTE + "SELECT name, age_number AS age FROM records WHERE age_number > 21"
)

CSV_ADULTS_BY_CITY = f"""{_RECORDS_CTE}
SELECT city, count(*) AS n_adults, avg(height_number) AS mean_height
FROM records JOIN cities USING (name)
WHERE age_number > 21
GROUP BY city
"""

CSV_TYPED_LOAD = f"""{_RECORDS_CTE}
SELECT file_name, count(n_fields) AS n_records,
       count(*) FILTER (
           n_fields = 4 AND (age IS NULL) = (age_number IS NULL) AND (height IS NULL) = (height_number IS NULL)
       ) AS n_loaded,
       n_records - n_loaded AS n_rejected
FROM csv_files LEFT JOIN records USING (file_name)
GROUP BY file_name
"""
