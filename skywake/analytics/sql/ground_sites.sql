-- The exact ground observations, each with the lowest cell that its own is connected to.
-- uses: dedupe_observations
WITH RECURSIVE ground AS (
    SELECT *, [floor(lat * 64)::INT, floor(lon * 64)::INT] AS cell
    FROM dedupe_observations
    WHERE on_ground AND position_source = 'exact'
), occupied AS (
    SELECT DISTINCT cell FROM ground
), touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM occupied AS a JOIN occupied AS b
        ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reach AS (
    SELECT cell, cell AS reached FROM occupied
    UNION
    SELECT reach.cell, neighbour FROM reach JOIN touching ON touching.cell = reached
)
SELECT * FROM ground JOIN (SELECT cell, min(reached) AS site FROM reach GROUP BY ALL) USING (cell)
