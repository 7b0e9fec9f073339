SELECT table_name, column_name, kind, count(*) AS row_count, rows_scanned
FROM (${text_values}), unnest(kinds) found(kind)
GROUP BY ALL
