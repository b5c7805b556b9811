-- uses: campaign_sites
SELECT DISTINCT ON (site, month)
       site, date_trunc('month', rate_date)::DATE AS month, rate_date, rate
FROM fx_rates
JOIN campaign_sites USING (site)
WHERE rate_date >= DATE '2026-01-01'
ORDER BY rate_date DESC
