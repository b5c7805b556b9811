-- Each cohort cube row once for every choice of the six filters that it passes.
-- uses: cohort_cube
SELECT s.site, m.month, p.product, g.segment, e.entity_type, u.user_class,
       c.* EXCLUDE (site, month, product, segment, entity_type)
FROM cohort_cube c,
     unnest([c.site, 'ALL']) AS s(site),
     unnest([strftime(c.month, '%Y-%m'), 'ALL']) AS m(month),
     unnest([c.product, 'ALL']) AS p(product),
     unnest([c.segment, 'ALL']) AS g(segment),
     unnest(['person', 'company', 'ALL']) AS e(entity_type),
     (VALUES ('NEW', 1), ('OLD', 0), ('ALL', NULL)) AS u(user_class, flag)
WHERE g.segment IS NOT NULL
  AND e.entity_type IN (c.entity_type, 'ALL')
  AND (u.user_class = 'ALL' OR u.flag = c.first_credit)
