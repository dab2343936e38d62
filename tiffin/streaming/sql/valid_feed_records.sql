-- Each valid record of the feed once, repaired, with every version of an order kept.
WITH order_records AS (SELECT DISTINCT * FROM order_feed),
settings AS (SELECT TIMESTAMP '2025-02-01' AS as_of, $service_area AS cities)
SELECT * FROM $repaired_records
