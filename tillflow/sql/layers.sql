-- Bronze, Silver and the star schema over the input tables, in DuckDB SQL.
-- Ingestion time is each message's broker timestamp (the archive backfill view).
WITH
msg AS (
    SELECT DISTINCT
        decode(key) AS kafka_key,
        decode(value) AS raw_json,
        topic AS source_topic,
        "partition" AS kafka_partition,
        "offset" AS kafka_offset,
        CAST("timestamp" AS TIMESTAMP) AS kafka_timestamp
    FROM sale_messages
),
doc AS (
    SELECT *,
        CASE WHEN json_valid(raw_json) AND json_type(raw_json::JSON) = 'OBJECT' THEN raw_json::JSON END AS j
    FROM msg
),
parsed AS (
    SELECT
        kafka_key, raw_json, source_topic, kafka_partition, kafka_offset, kafka_timestamp,
        CASE WHEN json_type(j, '$.order_id') <> 'NULL' THEN json_extract_string(j, '$.order_id') END AS order_id,
        CASE WHEN json_type(j, '$.product_id') <> 'NULL' THEN json_extract_string(j, '$.product_id') END AS product_id,
        CASE WHEN json_type(j, '$.product_name') <> 'NULL' THEN json_extract_string(j, '$.product_name') END AS product_name,
        CASE WHEN json_type(j, '$.category') <> 'NULL' THEN json_extract_string(j, '$.category') END AS category,
        CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
        CASE WHEN json_type(j, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(j, '$.unit_price') AS DOUBLE) END AS unit_price,
        CASE WHEN json_type(j, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) END AS total_amount,
        CASE WHEN json_type(j, '$.store_id') <> 'NULL' THEN json_extract_string(j, '$.store_id') END AS store_id,
        CASE WHEN json_type(j, '$.store_name') <> 'NULL' THEN json_extract_string(j, '$.store_name') END AS store_name,
        CASE WHEN json_type(j, '$.region') <> 'NULL' THEN json_extract_string(j, '$.region') END AS region,
        CASE WHEN json_type(j, '$.state') <> 'NULL' THEN json_extract_string(j, '$.state') END AS state,
        CASE WHEN json_type(j, '$.city') <> 'NULL' THEN json_extract_string(j, '$.city') END AS city,
        CASE WHEN json_type(j, '$.payment_method') <> 'NULL' THEN json_extract_string(j, '$.payment_method') END AS payment_method,
        CASE WHEN json_type(j, '$.customer_segment') <> 'NULL' THEN json_extract_string(j, '$.customer_segment') END AS customer_segment,
        CASE WHEN json_type(j, '$.transaction_timestamp') <> 'NULL' THEN json_extract_string(j, '$.transaction_timestamp') END AS transaction_timestamp,
        CASE WHEN json_type(j, '$.event_type') <> 'NULL' THEN json_extract_string(j, '$.event_type') END AS event_type,
        CASE WHEN json_type(j, '$._is_duplicate') <> 'NULL' THEN json_extract_string(j, '$._is_duplicate') END AS _is_duplicate
    FROM doc
),
lineage AS (
    SELECT *,
        kafka_timestamp AS ingestion_timestamp,
        sha256(concat_ws('||', order_id, product_id, store_id, transaction_timestamp)) AS row_hash
    FROM parsed
),
bronze AS (SELECT * FROM lineage WHERE order_id IS NOT NULL),
dead_letter AS (SELECT * FROM lineage WHERE order_id IS NULL),
first_rows AS (
    SELECT * FROM bronze
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY ingestion_timestamp, kafka_partition, kafka_offset, source_topic) = 1
),
bronze_filled AS (
    SELECT * REPLACE (
        coalesce(product_name, 'Unknown Product') AS product_name,
        coalesce(category, 'Uncategorized') AS category,
        coalesce(payment_method, 'unknown') AS payment_method,
        coalesce(customer_segment, 'unknown') AS customer_segment,
        coalesce(quantity, 1) AS quantity,
        coalesce(unit_price, 0.0) AS unit_price,
        coalesce(total_amount, coalesce(quantity, 1) * coalesce(unit_price, 0.0)) AS total_amount
    )
    FROM bronze
),
bronze_std AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
             THEN TRY_CAST(replace(replace(transaction_timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS transaction_timestamp,
        array_to_string(list_transform(string_split(trim(category, ' '), ' '),
                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
        lower(trim(payment_method, ' ')) AS payment_method
    )
    FROM bronze_filled
),
bronze_late AS (
    SELECT *,
        CAST(transaction_timestamp AS DATE) AS transaction_date,
        coalesce(epoch_us(ingestion_timestamp) // 1000000 - epoch_us(transaction_timestamp) // 1000000 > 300, false)
            AS is_late_arrival
    FROM bronze_std
),
silver AS (
    SELECT
        order_id, product_id, product_name, category, quantity, unit_price, total_amount,
        store_id, store_name, region, state, city, payment_method, customer_segment,
        transaction_timestamp, transaction_date, event_type, ingestion_timestamp, row_hash, is_late_arrival
    FROM bronze_late
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY ingestion_timestamp, kafka_partition, kafka_offset, source_topic) = 1
),
silver_keyed AS (
    SELECT *,
        strftime(transaction_timestamp, '%Y-%m-%d %H:%M:%S')
            || CASE WHEN epoch_us(transaction_timestamp) % 1000000 <> 0
                    THEN '.' || rtrim(lpad(CAST(epoch_us(transaction_timestamp) % 1000000 AS VARCHAR), 6, '0'), '0')
                    ELSE '' END AS ts_text
    FROM silver
),
fact AS (
    SELECT
        sha256(coalesce(order_id, '__NULL__') || '||' || coalesce(ts_text, '__NULL__')) AS sale_key,
        order_id,
        sha256(coalesce(product_id, '__NULL__')) AS product_key,
        sha256(coalesce(store_id, '__NULL__')) AS store_key,
        CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER) AS date_key,
        quantity, unit_price, total_amount, payment_method, customer_segment, transaction_timestamp
    FROM silver_keyed
),
latest_store AS (
    SELECT store_id, store_name, region, state, city FROM silver
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC) = 1
),
dim_store AS (
    SELECT sha256(store_id) AS store_key, store_id, store_name, region, state, city FROM latest_store
),
dim_product AS (
    SELECT sha256(product_id) AS product_key, product_id, product_name, category,
           unit_price AS current_unit_price, true AS is_current
    FROM silver
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC) = 1
),
calendar AS (
    SELECT CAST(d AS DATE) AS full_date FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)
),
dim_date AS (
    SELECT
        CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
        full_date,
        CAST(year(full_date) AS INTEGER) AS year,
        CAST(quarter(full_date) AS INTEGER) AS quarter,
        CAST(month(full_date) AS INTEGER) AS month,
        strftime(full_date, '%B') AS month_name,
        CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
        CAST(day(full_date) AS INTEGER) AS day_of_month,
        CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
        strftime(full_date, '%A') AS day_name,
        dayofweek(full_date) IN (0, 6) AS is_weekend
    FROM calendar
),
history_runs AS (
    SELECT k,
           CAST(make_date(2025 + k // 12, k % 12 + 1, 1) AS DATE) AS run_date,
           CASE WHEN k < 12 THEN CAST(make_date(2025 + k // 12, k % 12 + 1, 1) AS TIMESTAMP) END AS cutoff
    FROM range(1, 13) t(k)
),
as_of AS (SELECT max(kafka_timestamp) AS ts, CAST(max(kafka_timestamp) AS DATE) AS d FROM msg),
sel AS (
    SELECT f.*, d.full_date, s.region, s.store_name
    FROM fact f
    JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_store s ON f.store_key = s.store_key
    WHERE d.full_date BETWEEN (SELECT d FROM as_of) - INTERVAL 30 DAY AND (SELECT d FROM as_of)
),
landed_typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+') THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS q_i,
        CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(unit_price, ' ') AS DOUBLE) END AS p_d,
        CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(total_amount, ' ') AS DOUBLE) END AS t_d,
        CASE WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN TRY_CAST(transaction_timestamp AS TIMESTAMP) END AS ts_t
    FROM landed_sales
),
load_time AS (SELECT max(ts_t) AS ts FROM landed_typed),
raw AS (
    SELECT order_id, product_id, product_name, category, q_i AS quantity, p_d AS unit_price, t_d AS total_amount,
           store_id, store_name, region, state, city, payment_method, customer_segment,
           ts_t AS transaction_timestamp, event_type,
           (SELECT ts FROM load_time) AS ingestion_timestamp, batch_id, 'kafka' AS source_system, row_hash,
           (SELECT ts FROM load_time) AS _loaded_at, source_file, file_row
    FROM landed_typed
    WHERE NOT ((quantity IS NOT NULL AND q_i IS NULL) OR (unit_price IS NOT NULL AND p_d IS NULL)
               OR (total_amount IS NOT NULL AND t_d IS NULL) OR (transaction_timestamp IS NOT NULL AND ts_t IS NULL))
),
staged AS (
    SELECT order_id, product_id,
        coalesce(nullif(trim(product_name, ' '), ''), 'Unknown Product') AS product_name,
        coalesce(nullif(trim(category, ' '), ''), 'Uncategorized') AS category,
        coalesce(quantity, 1) AS quantity,
        coalesce(unit_price, 0.0) AS unit_price,
        coalesce(total_amount, quantity * unit_price) AS total_amount,
        store_id,
        coalesce(nullif(trim(store_name, ' '), ''), 'Unknown Store') AS store_name,
        region, state, city,
        lower(trim(coalesce(payment_method, 'unknown'), ' ')) AS payment_method,
        lower(trim(coalesce(customer_segment, 'unknown'), ' ')) AS customer_segment,
        transaction_timestamp, CAST(transaction_timestamp AS DATE) AS transaction_date,
        event_type, batch_id, row_hash, source_file, file_row
    FROM raw
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
),
staged_products AS (
    SELECT product_id, product_name, category, unit_price AS current_unit_price FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC, row_hash DESC NULLS LAST) = 1
),
staged_stores AS (
    SELECT store_id, store_name, region, state, city FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC) = 1
),
enriched AS (
    SELECT s.* EXCLUDE (source_file, file_row), p.current_unit_price AS catalog_unit_price,
           coalesce(s.unit_price <> p.current_unit_price, false) AS has_price_discrepancy
    FROM staged s LEFT JOIN staged_products p ON s.product_id = p.product_id
),
staged_ts AS (
    SELECT *,
        strftime(transaction_timestamp, '%Y-%m-%d %H:%M:%S')
            || CASE WHEN epoch_us(transaction_timestamp) % 1000000 <> 0
                    THEN '.' || rtrim(lpad(CAST(epoch_us(transaction_timestamp) % 1000000 AS VARCHAR), 6, '0'), '0')
                    ELSE '' END AS ts_text
    FROM enriched
),
fact_staged AS (
    SELECT
        sha256(coalesce(order_id, '__NULL__') || '||' || coalesce(ts_text, '__NULL__')) AS sale_key,
        order_id,
        sha256(coalesce(product_id, '__NULL__')) AS product_key,
        sha256(coalesce(store_id, '__NULL__')) AS store_key,
        CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER) AS date_key,
        quantity, unit_price, total_amount, payment_method, customer_segment, transaction_timestamp
    FROM staged_ts
),
fd AS (
    SELECT f.*, d.full_date, d.year, d.quarter, d.month, d.month_name, d.day_name, d.day_of_week, d.is_weekend
    FROM fact f JOIN dim_date d ON f.date_key = d.date_key
)