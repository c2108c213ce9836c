-- Cleaned opportunities with their BU group (rows in no group have NULL), as a CTE named clean.
clean AS (
  SELECT *, CASE WHEN business_unit IN ('BEAUTY & HYGIENE', 'FOOD & FEED') THEN 'BH/FF'
                 WHEN business_unit IN ('INDUSTRIAL', 'CROP CARE') THEN 'IND/CC' END AS bu_group
  FROM clean_opportunities
),
