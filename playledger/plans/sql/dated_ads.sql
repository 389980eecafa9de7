SELECT event_timestamp_us,
       make_timestamp(event_timestamp_us) AS event_timestamp,
       if(try_cast(event_date AS DATE)::VARCHAR = event_date AND length(event_date) = 10,
          try_cast(event_date AS DATE), NULL) AS event_date,
       * EXCLUDE (event_timestamp_us, event_date)
FROM ad_events
