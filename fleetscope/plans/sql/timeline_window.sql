-- Node timeline rows of the last sixty minutes.
SELECT * FROM node_timeline WHERE start_time >= TIMESTAMPTZ '2026-11-08 00:00:00+00' - INTERVAL 60 MINUTE
