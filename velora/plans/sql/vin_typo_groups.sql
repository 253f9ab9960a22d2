WITH ids AS (SELECT vin_number AS vin, count(*) AS n FROM sale_events WHERE trim(vin_number, ' ') <> '' GROUP BY 1),
cut AS (SELECT vin, n, i, vin[:i - 1] || vin[i + 1:] AS rest FROM ids, unnest(range(1, length(vin) + 1)) AS u(i)),
pairs AS (
  SELECT a.vin AS x, b.vin AS y FROM cut a JOIN cut b ON a.i = b.i AND a.rest = b.rest AND a.vin < b.vin
  UNION SELECT least(c.vin, d.vin), greatest(c.vin, d.vin) FROM cut c JOIN ids d ON c.rest = d.vin)
SELECT x AS vin_number, y AS similar_vin, a.n AS vin_rows, b.n AS similar_rows
FROM pairs JOIN ids a ON a.vin = x JOIN ids b ON b.vin = y
