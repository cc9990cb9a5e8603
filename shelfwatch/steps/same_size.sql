-- uses: add_sizes
SELECT *, 'units matched' AS size_match FROM add_sizes WHERE own_size = comp_size
