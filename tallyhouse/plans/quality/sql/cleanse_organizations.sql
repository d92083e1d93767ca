WITH tidied AS (
    SELECT organization_id,
           nullif(trim(regexp_replace(COLUMNS('organization_name|registration_number|address|contact_info'),
                                      '[ \x{a0}\t\r\n]+', ' ', 'g'), ' '), '')
    FROM latest_organizations
), cleaned AS (
    SELECT organization_id, organization_name,
           nullif(regexp_extract(regexp_replace(registration_number, '[ -]', '', 'g'), '^[0-9]{13}$'), '')
               AS registration_number,
           address,
           CASE WHEN regexp_full_match(contact_info, '[^ @]+@[^ @]+')
                THEN translate(contact_info, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS email,
           nullif(regexp_extract(replace(contact_info, ' ', ''), '^\+[0-9]{7,15}$'), '') AS phone
    FROM tidied
)
SELECT *, organization_name IS NOT NULL AND registration_number IS NOT NULL AS is_valid FROM cleaned
