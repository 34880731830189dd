WITH traits AS (
    SELECT batch_no,
        unnest(['status', 'quantity', 'price_form', 'date_form']) AS trait,
        unnest([coalesce(lower(trim(status, ' ')), 'unknown'), quantity::VARCHAR] || [
            regexp_replace(regexp_replace(text, '[A-Za-z]', 'A', 'g'), '\d[\d,]*', '9', 'g')
            FOR text IN [price, order_date]
        ]) AS value
    FROM ${all_order_copies}
), shares AS (
    SELECT batch_no, trait, value,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_no, trait) AS share
    FROM traits
    GROUP BY batch_no, trait, value
), excesses AS (
    SELECT batch.*, greatest(batch.share - coalesce(usual.share, 0), 0) AS excess
    FROM (FROM shares WHERE batch_no IS NOT NULL) AS batch
    LEFT JOIN (FROM shares WHERE batch_no IS NULL) AS usual
        ON usual.trait = batch.trait AND usual.value IS NOT DISTINCT FROM batch.value
)
SELECT batch_no, trait, sum(excess) AS drift,
    first(value ORDER BY excess DESC, value DESC NULLS LAST) AS risen_value,
    sum(excess) <= 0.1 AS passed
FROM excesses
GROUP BY batch_no, trait
