-- The parsed polls with the time of their landing.
-- uses: quote_parse
SELECT * FROM quote_parse JOIN (SELECT DISTINCT poll_id, landed_at FROM quote_polls) USING (poll_id)
