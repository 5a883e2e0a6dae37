-- The event that describes each dialled lead.
-- uses: funnel_context, scoped_dials
SELECT * FROM funnel_context SEMI JOIN scoped_dials ON id_lead = sk_lead
