SELECT *, total_elapsed_time / 1000 AS execution_seconds, bytes_scanned / 1024 ** 3 AS gb_scanned,
    2 ** (list_position(['XSMALL', 'SMALL', 'MEDIUM', 'LARGE', 'XLARGE', '2XLARGE', '3XLARGE',
        '4XLARGE', '5XLARGE', '6XLARGE'], warehouse_size) - 1) AS rate,
    if(rate IS NULL, 0, total_elapsed_time / 3600000 * rate * 2) AS estimated_cost_usd,
    left(query_text, 200) AS query_preview
FROM query_history
