-- uses: category_brand_worklist, category_payloads, response_quarantine
SELECT DISTINCT w.run_at, category_id, brand_value, slug, coalesce(reason, 'missing') AS reason
FROM category_brand_worklist w
ANTI JOIN category_payloads USING (run_at, category_id, brand_value)
LEFT JOIN response_quarantine q ON q.source_table = 'category_responses'
    AND q.run_at = w.run_at AND q.request_key = category_id || '|' || brand_value
WHERE brand_value IS NOT NULL
