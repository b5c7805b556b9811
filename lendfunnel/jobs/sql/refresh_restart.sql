-- uses: cube_sizes as of 2026-05-31, cube_sizes
SELECT 'stopped' AS phase, * FROM earlier_cube_sizes
UNION ALL
SELECT 'restarted', * FROM cube_sizes
