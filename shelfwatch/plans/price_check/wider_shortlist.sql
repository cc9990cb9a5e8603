-- The shortlist under the wider rules.
-- uses: match_candidates
SELECT * FROM match_candidates WHERE perc_cheaper > 0.05 AND similarity > 40
