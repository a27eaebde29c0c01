-- The stop times at each area's station, wherever they are stored.
-- uses: calls_at
SELECT * FROM calls_at
