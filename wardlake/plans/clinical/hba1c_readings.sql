SELECT *, try_cast(result_value AS DOUBLE) AS hba1c
FROM current_labs
WHERE test_code = 'HBA1C' AND isfinite(hba1c)
    AND regexp_full_match(trim(result_value, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
