-- The exhaustion curve by days since the lead's newest import.
-- uses: age_curves
SELECT * EXCLUDE (curve) FROM age_curves WHERE curve = 'age'
