WITH texts AS MATERIALIZED (
    SELECT msg_partition, msg_offset, {{json_any_case: date}} AS date, {{json_any_case: symbol}} AS symbol,
           {{json_any_case: open}} AS open, {{json_any_case: high}} AS high, {{json_any_case: low}} AS low,
           {{json_any_case: close}} AS close, {{json_any_case: volume}} AS volume,
           {{json_any_case: processed_at}} AS processed_at, {{json_any_case: source}} AS source
    FROM ({{json_messages: price_messages}})
),
leniently_valid AS (
    WITH bronze_bars AS (
        SELECT * REPLACE (
            {{readable_number: open}} AS open, {{readable_number: high}} AS high, {{readable_number: low}} AS low,
            {{readable_number: close}} AS close, TRY_CAST(trunc({{readable_number: volume}}) AS BIGINT) AS volume
        )
        FROM texts
    )
    {{valid_rows}}
),
strictly_valid AS (
    WITH bronze_bars AS ({{bronze_job}}) {{valid_rows}}
)
SELECT msg_partition, msg_offset, symbol, date, open, high, low, close, volume
FROM leniently_valid ANTI JOIN strictly_valid USING (msg_partition, msg_offset)
