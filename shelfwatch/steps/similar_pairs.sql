-- uses: score_name_pairs
FROM score_name_pairs WHERE similarity > 30
