-- The campaign's sites in display order.
SELECT * FROM (VALUES ('SA', 1), ('SB', 2), ('SC', 3), ('SD', 4)) AS t(site, site_no)
