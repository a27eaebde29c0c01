-- The first alias listed for each stop id in an area and network.
SELECT * FROM stop_aliases
QUALIFY row_number() OVER (PARTITION BY area_id, network, stop_id ORDER BY alias_id) = 1
