WITH last_good_file AS (
    SELECT * FROM deliveries WHERE status = 'SUCCESS' AND target = 'lake.finance.fx_rates' AND mode = 'OVERWRITE'
    QUALIFY row_number() OVER (ORDER BY config_id DESC, name DESC) = 1
)
SELECT cell['currency'] AS currency, try_cast(cell['rate'] AS double) AS rate,
    try_cast(cell['valid_on'] AS date) AS valid_on, lineage.*
FROM last_good_file JOIN csv_rows USING (body)
