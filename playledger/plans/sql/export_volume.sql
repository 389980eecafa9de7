-- uses: event_timeline
SELECT event_name AS event_type, count(*) AS events FROM event_timeline GROUP BY ALL
