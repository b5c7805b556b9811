-- uses: placement_slices
SELECT * EXCLUDE (user_class) FROM placement_slices WHERE user_class = 'ALL'
