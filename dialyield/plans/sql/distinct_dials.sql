-- Each dial in scope once.
-- uses: scoped_dials
SELECT DISTINCT * FROM scoped_dials
