-- The employments in an eligible post.
SELECT * FROM employees SEMI JOIN eligible_posts ON current_post_id = id
