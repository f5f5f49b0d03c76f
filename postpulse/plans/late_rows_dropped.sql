-- (row, window) pairs of 10 min windows every 10 s that a feed drops as late: window
-- end <= stream time - 100 ms, stream time being the largest event time among
-- earlier offsets of the row's partition.
WITH s AS (
  SELECT kafka_partition, kafka_offset, id, event_time, epoch_us(event_time) AS us,
         max(epoch_us(event_time)) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM posts
), w AS (
  SELECT s.*, (us // 10000000 + i) * 10000000 AS end_us FROM s, range(1, 61) AS r(i) WHERE st IS NOT NULL
)
SELECT kafka_partition, kafka_offset, id, event_time, end_us // 1000 AS window_end
FROM w WHERE end_us <= st - 100000
