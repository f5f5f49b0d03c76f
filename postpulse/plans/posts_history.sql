-- Each post once: its earliest delivery, by event time, partition and offset.
SELECT *, date_trunc('hour', event_time) AS event_hour
FROM posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time, kafka_partition, kafka_offset) = 1
