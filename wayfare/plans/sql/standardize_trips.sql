WITH blanks AS (
    SELECT string_agg(chr(c::INT), '') AS chars
    FROM (SELECT unnest(range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]) AS c)
), texts AS (
    SELECT id, 'region' AS col, trim(region, chars) AS spelling FROM trips, blanks WHERE region IS NOT NULL
    UNION ALL
    SELECT id, 'datasource', trim(datasource, chars) FROM trips, blanks WHERE datasource IS NOT NULL
), ranked AS (
    SELECT col, lower(spelling) AS name, spelling,
           row_number() OVER (PARTITION BY col, lower(spelling) ORDER BY count(*) DESC, spelling) AS place
    FROM texts GROUP BY col, spelling
), standard AS (
    SELECT t.id, t.col, r.spelling FROM texts t JOIN ranked r ON t.col = r.col AND lower(t.spelling) = r.name AND r.place = 1
)
SELECT t.id, r.spelling AS region, origin_x, origin_y, destination_x, destination_y, datetime, d.spelling AS datasource
FROM trips t
LEFT JOIN standard r ON r.id = t.id AND r.col = 'region'
LEFT JOIN standard d ON d.id = t.id AND d.col = 'datasource'
