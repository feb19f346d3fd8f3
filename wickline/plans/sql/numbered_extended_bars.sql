-- The extended bars, fit to stand in for the stored ones.
-- uses: extended_bars
SELECT * REPLACE (row_number() OVER () AS bar_id) FROM extended_bars
