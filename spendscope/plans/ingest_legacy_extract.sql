WITH t AS (
    SELECT x1,
           CASE WHEN a_aid_acontid_piid IN ('', 'NA') THEN NULL ELSE a_aid_acontid_piid END AS piid,
           CASE WHEN ag_name IN ('', 'NA') THEN NULL ELSE ag_name END AS agency_name,
           CASE WHEN bureau_name IN ('', 'NA') THEN NULL ELSE bureau_name END AS bureau_name,
           CASE WHEN cd_contactiontype IN ('', 'NA') THEN NULL ELSE cd_contactiontype END AS action_type,
           CASE WHEN cd_descofcontreq IN ('', 'NA') THEN NULL ELSE cd_descofcontreq END AS description_of_requirement,
           CASE WHEN funding_agency_name IN ('', 'NA') THEN NULL ELSE funding_agency_name END AS funding_agency_name,
           CASE WHEN naics_code IN ('', 'NA') THEN NULL ELSE naics_code END AS naics_code,
           CASE WHEN prod_or_serv_code IN ('', 'NA') THEN NULL ELSE prod_or_serv_code END AS product_or_service_code,
           CASE WHEN refidvid_piid IN ('', 'NA') THEN NULL ELSE refidvid_piid END AS reference_piid,
           CASE WHEN vend_contoffbussizedeterm IN ('', 'NA') THEN NULL ELSE vend_contoffbussizedeterm END AS co_bus_size_determination_code,
           CASE WHEN vend_dunsnumber IN ('', 'NA') THEN NULL ELSE vend_dunsnumber END AS vendor_duns,
           obligatedamount, signeddate
    FROM legacy_extract
)
SELECT x1 AS "index", piid, agency_name, bureau_name, action_type, description_of_requirement, funding_agency_name,
       naics_code, product_or_service_code, reference_piid, co_bus_size_determination_code, vendor_duns,
       CASE WHEN regexp_full_match(obligatedamount, '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(obligatedamount AS DECIMAL(18, 2)) END AS dollars_obligated,
       CASE
         WHEN regexp_full_match(signeddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(signeddate, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(signeddate, '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00')
           THEN CAST(try_strptime(signeddate[1:10], '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(signeddate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(signeddate, '%m/%d/%Y') AS DATE)
       END AS date_signed
FROM t
