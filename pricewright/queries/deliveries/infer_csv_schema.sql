-- Uses: csv_field_forms
WITH typed AS (
    SELECT file_name, place::INT AS column_no, column_name, feed, count(field) AS filled_values,
           CASE WHEN bool_and(is_integer) THEN 'bigint'
                WHEN bool_and(is_decimal) THEN 'double'
                WHEN bool_and(is_time) THEN 'timestamp'
                ELSE 'string' END AS inferred_type
    FROM (
        SELECT file_name, feed, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
        FROM split_csv_lines
        WHERE line_no = 1
    )
    LEFT JOIN csv_field_forms USING (file_name, place)
    GROUP BY file_name, place, column_name, feed
)
SELECT * EXCLUDE (alike),
       inferred_type <> first(inferred_type) OVER (PARTITION BY feed, column_name ORDER BY -alike, inferred_type)
           AS drifted
FROM (SELECT *, count(*) OVER (PARTITION BY feed, column_name, inferred_type) AS alike FROM typed)
