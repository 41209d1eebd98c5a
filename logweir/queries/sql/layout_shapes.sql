-- Each layout's field names and positions, ordered by position and then name.
SELECT layout, split_on,
       list(name ORDER BY place, name) AS names,
       list(place ORDER BY place, name) AS places,
       max(place) + 1 AS width
FROM (SELECT layout, split_on, unnest(map_keys(fields)) AS name, unnest(map_values(fields)) AS place
      FROM (SELECT *, CAST(CAST(fields_json AS JSON) AS MAP(VARCHAR, INTEGER)) AS fields FROM layouts))
GROUP BY layout, split_on
