-- uses: event_timeline, stratified_user_sample
SELECT row_number() OVER (
           ORDER BY user_pseudo_id, event_timestamp_us, event_name, t.country NULLS FIRST, placement NULLS FIRST,
                    revenue_usd NULLS FIRST, product_id NULLS FIRST, t.payer_segment NULLS FIRST
       ) AS position,
       user_pseudo_id AS user_id,
       event_name AS event_type,
       floor(event_timestamp_us * 0.001)::BIGINT AS time,
       placement, revenue_usd, product_id,
       nullif(country, '') AS country,
       nullif(payer_segment, '') AS payer_segment,
       'iOS' AS platform,
       'en' AS language,
       user_pseudo_id || '-' || event_timestamp_us AS insert_id
FROM event_timeline t SEMI JOIN stratified_user_sample USING (user_pseudo_id)
QUALIFY position <= 500
