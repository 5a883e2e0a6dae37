-- The exhaustion curve by days since the import in force at the call.
-- uses: age_curves
SELECT * EXCLUDE (curve) FROM age_curves WHERE curve = 'age_at_call'
