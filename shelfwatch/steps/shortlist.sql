-- uses: match_candidates
SELECT * FROM match_candidates WHERE perc_cheaper > 0.10 AND similarity > 50
