-- uses: category_leaves
SELECT * EXCLUDE (slug) FROM category_leaves
