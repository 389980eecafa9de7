-- uses: user_spans
SELECT user_pseudo_id, row_number() OVER (ORDER BY md5('42|' || user_pseudo_id), user_pseudo_id) AS draw,
       first_us, last_us
FROM user_spans
QUALIFY draw <= greatest(1, 3 * count(*) OVER () // 100)
