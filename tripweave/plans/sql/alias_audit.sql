-- The problems of each alias.
-- uses: first_aliases
SELECT * FROM (
    SELECT a.alias_id,
           unnest([
               if(a.stop_id IN (SELECT stop_id FROM stops), NULL, 'unknown_stop'),
               if(a.stop_id IN (SELECT stop_id FROM stop_times), NULL, 'never_served'),
               if(list_contains(if(a.network = 'bus', bus_axis, rail_axis), a.stop), NULL, 'off_axis'),
               if(a.alias_id = winner.alias_id, NULL, if(a.stop = winner.stop, 'repeated', 'shadowed'))
           ]) AS problem,
           a.area_id, a.network, a.stop, a.stop_id
    FROM stop_aliases a JOIN first_aliases winner USING (area_id, network, stop_id) LEFT JOIN areas USING (area_id)
    WHERE a.network IN ('bus', 'rail')
)
WHERE problem IS NOT NULL
