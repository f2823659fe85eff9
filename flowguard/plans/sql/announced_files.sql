-- Per distinct announced name: messages, first and last broker time.
SELECT CAST(value AS VARCHAR) AS filename, count(*) AS announcements,
       min("timestamp") AS first_announced_at, max("timestamp") AS last_announced_at
FROM announcements WHERE value IS NOT NULL GROUP BY 1
