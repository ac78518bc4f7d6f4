-- Every delivered line with its unquoted fields, which are null if the quoting is broken.
SELECT * EXCLUDE (pieces),
       if(array_to_string(pieces, '') = raw_line || ',',
          [if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]) FOR piece IN pieces], NULL) AS fields
FROM (SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),') AS pieces FROM csv_lines)
