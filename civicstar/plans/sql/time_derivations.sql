-- Epoch values and time-of-day parts of each distinct load timestamp.
SELECT ingest_timestamp, epoch_us(ingest_timestamp) / 1000000.0 AS epoch_seconds,
       epoch_ms(ingest_timestamp) AS epoch_millis, epoch_us(ingest_timestamp) AS epoch_micros,
       epoch_ns(ingest_timestamp) AS epoch_nanos, strftime(ingest_timestamp, '%H:%M:%S') AS iso_time,
       CAST(hour(ingest_timestamp) AS INTEGER) AS hour, CAST(minute(ingest_timestamp) AS INTEGER) AS minute,
       CAST(second(ingest_timestamp) AS INTEGER) AS second, count(*) AS row_count
FROM individual_contribution GROUP BY ingest_timestamp
