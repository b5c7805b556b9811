-- uses: cohort_slices
SELECT site, month, product, segment, entity_type, offered, unnest([1, 2, 3, 4, 5, 6]) AS step_no,
       unnest(['Oferta', 'Views', 'Clicks', 'Simulador', 'R&C', 'Congrats']) AS step_name,
       unnest([offered, views, clicks, simulator, review, originated]) AS sellers,
       unnest([NULL, offered, views, clicks, simulator, review]) AS previous
FROM cohort_slices
