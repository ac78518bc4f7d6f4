-- Every non-empty field of a well-shaped record, with the forms that it fits.
-- Uses: csv_record_shapes
SELECT file_name, line_no, place, names[place] AS name, list_position(names, names[place]) = place AS counts, field,
       regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_integer,
       regexp_full_match(field, '[+-]?\d+(\.\d+)?') AS is_decimal,
       regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
           AND field >= '0001' AND try_cast(field AS TIMESTAMP) IS NOT NULL AS is_time
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM csv_record_shapes)
WHERE fault IS NULL AND field <> ''
