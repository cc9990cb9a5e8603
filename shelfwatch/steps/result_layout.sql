-- uses: match_candidates
FROM match_candidates
