-- Uses: accepted_csv_records
SELECT file_name, count(accepted.line_no) AS accepted_rows, count(rejected.line_no) AS rejected_rows,
       count(*) - accepted_rows - rejected_rows AS skipped_lines
FROM csv_lines
LEFT JOIN accepted_csv_records AS accepted USING (file_name, line_no)
LEFT JOIN rejected_csv_lines AS rejected USING (file_name, line_no)
GROUP BY file_name
