WITH s AS (
  SELECT room, epoch_us(started_at) AS st, epoch_us(finished_at) AS en
  FROM attendance_session
  WHERE finished_at IS NOT NULL AND finished_at > started_at
), days AS (
  SELECT room, st, en,
         unnest(generate_series(st // 86400000000, (en - 1) // 86400000000)) AS d
  FROM s
), pieces AS (
  SELECT row_number() OVER () AS piece, room, d,
         greatest(st, d * 86400000000) AS ps, least(en, (d + 1) * 86400000000) AS pe
  FROM days
), at_start AS (
  SELECT a.piece, a.room, a.d, count(*) AS open
  FROM pieces a JOIN pieces b
    ON a.room = b.room AND a.d = b.d AND b.ps <= a.ps AND a.ps < b.pe
  GROUP BY a.piece, a.room, a.d
)
SELECT room, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, max(open) AS peak
FROM at_start GROUP BY room, d
