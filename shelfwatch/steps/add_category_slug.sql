-- uses: category_leaves
SELECT DISTINCT category_id, url, slug FROM category_leaves
