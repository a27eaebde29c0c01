-- The files whose body is one JSON array of entries with fields of the right types.
SELECT file_id, area_id, network, type,
       from_json(document, '[{"trip_id": "VARCHAR", "stops": [{"stop": "VARCHAR", "time": "VARCHAR"}]}]') AS entries
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM timetable_files)
WHERE json_type(document) = 'ARRAY'
  AND list_has_all(['OBJECT'], json_type(document, '$[*]') || json_type(document, '$[*].stops[*]'))
  AND list_has_all(['ARRAY', 'NULL'], json_type(document, '$[*].stops'))
  AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$[*].trip_id')
                                        || json_type(document, '$[*].stops[*].stop')
                                        || json_type(document, '$[*].stops[*].time'))
