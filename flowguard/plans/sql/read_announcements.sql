-- Announcement messages as file names with their topic position and broker time.
SELECT "partition", "offset", CAST(value AS VARCHAR) AS filename, "timestamp" FROM announcements
