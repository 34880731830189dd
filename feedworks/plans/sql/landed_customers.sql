-- The nested records in the readable customer files.
WITH objects AS (SELECT unnest(objects) AS o FROM ${customer_file_objects}),
fields AS (
    SELECT o,
        [
            CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v AS BIGINT) END
            FOR v IN json_extract(o, ['$.customer_id', '$.record_version'])
        ] AS numbers,
        [
            CASE WHEN json_type(v) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN v ->> '$' END
            FOR v IN json_extract(o, [
                '$.name', '$.email', '$.signup_date', '$.address.city', '$.address.state',
                '$.address.zip'
            ]) || json_extract(o, '$.tags[*]')
        ] AS texts
    FROM objects
)
SELECT numbers[1] AS customer_id, texts[1] AS name, texts[2] AS email,
    CASE WHEN regexp_full_match(texts[3], '\d{4}-\d\d-\d\d') AND NOT texts[3] ^@ '0000'
        THEN try_cast(texts[3] AS DATE) END AS signup_date,
    numbers[2] AS record_version,
    {'city': texts[4], 'state': texts[5], 'zip': texts[6]} AS address,
    CASE WHEN json_type(o, '$.tags') = 'ARRAY' THEN texts[7:] END AS tags
FROM fields
