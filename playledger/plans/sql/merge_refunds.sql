-- uses: refunded_payments
SELECT event_date, count(*) AS payments, count(*) FILTER (refund > 0) AS refunded_payments,
       sum(gross)::DOUBLE AS gross_usd, sum(refund)::DOUBLE AS refunded_usd, sum(gross - refund)::DOUBLE AS net_usd
FROM refunded_payments
GROUP BY ALL
