-- Ids delivered more than once; replays repeat a (partition, offset) already seen.
SELECT id, count(*) AS deliveries,
       count(DISTINCT (kafka_partition, kafka_offset)) AS distinct_offsets,
       count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS replays,
       min(event_time) AS first_event_time
FROM posts GROUP BY id HAVING count(*) > 1
