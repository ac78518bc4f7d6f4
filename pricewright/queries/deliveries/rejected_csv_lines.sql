-- Uses: csv_field_forms
SELECT file_name, line_no, feed, raw_line, ifnull(fault, 'value') AS reason
FROM csv_record_shapes AS record
WHERE fault IS NOT NULL OR EXISTS (
    SELECT 1 FROM csv_field_forms
    WHERE file_name = record.file_name AND line_no = record.line_no AND counts
      AND NOT CASE name WHEN 'price' THEN is_decimal WHEN 'quantity' THEN is_integer WHEN 'timestamp' THEN is_time END
)
