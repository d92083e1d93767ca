WITH RECURSIVE identifiers AS (
    SELECT organization_id, regexp_replace(registration_number, '[ -]', '', 'g') AS identifier
    FROM organizations WHERE regexp_full_match(identifier, '[0-9]{13}')
    UNION
    SELECT organization_id,
           translate(trim(contact_info, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM organizations WHERE contains(contact_info, '@')
), links AS (
    SELECT DISTINCT a.organization_id AS here, b.organization_id AS there
    FROM identifiers a JOIN identifiers b USING (identifier) WHERE a.organization_id <> b.organization_id
), reachable (organization_id, other) AS (
    SELECT organization_id, organization_id FROM latest_organizations
    UNION
    SELECT organization_id, there FROM reachable JOIN links ON here = other
)
SELECT organization_id, min(other) AS master_id, count(*) AS group_size FROM reachable GROUP BY organization_id
