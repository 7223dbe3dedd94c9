"""Source table schemas. Any foreign key may be null, 0 (meaning "none") or orphaned."""

from martwright.storage.tables import Table

# One row per patient registration, with its medical record numbers.
PATIENT = Table(
    "patient",
    """pat_id1 bigint, last_name string, first_name string, middle_name string,
    mrns array<string>""",
)

# One row per revision (unique sch_id) of an appointment (sch_set_id).
SCHEDULE_REV = Table(
    "schedule_rev",
    """sch_id bigint, sch_set_id bigint, pat_id1 bigint, activity string,
    create_dttm timestamp_ntz, status_hist string""",
)

# Current appointments, each with a single status. Rows with the same sch_id are duplicates.
VW_SCHEDULE = Table(
    "vw_schedule",
    """sch_id bigint, pat_id1 bigint, app_dttm timestamp_ntz, activity string, short_desc string,
    location_id bigint, location string, dept string, staff_id bigint, duration_time bigint,
    status string""",
)

# Coded procedures and supplies. Rows with the same chg_id are duplicates.
CHARGE = Table(
    "charge",
    """chg_id bigint, pat_id1 bigint, sch_id bigint, prs_id bigint, hsp_code string,
    proc_dttm timestamp_ntz, create_dttm timestamp_ntz, reviewed int, is_void int, prof_esi int,
    tech_esi int, modifier1 string, modifier2 string, modifier3 string, modifier4 string,
    days_units decimal(18,4), staff_id bigint, rend_fac_id bigint, tpg_id1 bigint, tpg_id2 bigint,
    tpg_id3 bigint, tpg_id4 bigint""",
)

# One row per drug administration record. Corrections reuse the same rxa_set_id.
PHARM_ADM = Table(
    "pharm_adm",
    """rxa_set_id bigint, rxo_set_id bigint, orc_set_id bigint, pat_id1 bigint,
    adm_dttm timestamp_ntz, adm_end_dttm timestamp_ntz, adm_code bigint, adm_amount decimal(18,4),
    adm_units bigint, admin_route bigint, status_enum int, prs_id bigint,
    create_dttm timestamp_ntz""",
)

# One row per order revision. Version 0 is the latest; older revisions are numbered from 1.
CLINICAL_ORDERS = Table(
    "clinical_orders",
    """orc_set_id bigint, version int, order_type int, ord_provider bigint, pat_id1 bigint,
    tpg_id bigint, edit_dttm timestamp_ntz""",
)

# One row per revision of a test, referral or appointment requested in an order.
OBS_REQ = Table(
    "obs_req", "orc_set_id bigint, prs_id bigint, version int, obs_dttm timestamp_ntz"
)

# Billing, drug, scheduling, ordering and administrative codes in one table; unique prs_id.
CPT = Table(
    "cpt",
    "prs_id bigint, cpt_code string, hsp_code string, drg_id bigint, description string",
)

# Procedure dimension from the billing warehouse; unique proc_key.
PROC_DIM = Table(
    "proc_dim",
    "proc_key bigint, proc_cd string, proc_name string, proc_cat string, proc_group_cat string",
)

# One row per drug product; unique drg_id.
DRUG = Table(
    "drug",
    "drg_id bigint, drug_label string, generic_name string, drug_type bigint, med_id bigint",
)

# One row per candidate standard code for a drug.
DRUG_CODE_MAPPING = Table(
    "drug_code_mapping",
    """med_id bigint, rm_id bigint, code_set int, code_value string, code_description string,
    best_match int, code_type string""",
)

# Facility, diagnosis ('topog') and label ('obs_def') lookups; unique entry_id per kind.
CODE_BOOK = Table(
    "code_book", "entry_id bigint, kind string, diag_code string, entry_text string"
)

# Revisions of assessment results. Rows with the same obx_set_id and version are duplicates.
OBS_RESULT = Table(
    "obs_result",
    """obx_set_id bigint, version int, pat_id1 bigint, obs_dttm timestamp_ntz, obd_id bigint,
    obs_value string, obs_units bigint, is_void int, orc_set_id bigint, staff_id bigint,
    create_dttm timestamp_ntz""",
)

# Records of a patient's birth date and sex. Later records supersede earlier ones.
DEMOGRAPHICS = Table(
    "demographics",
    "demo_id bigint, pat_id1 bigint, birth_dttm timestamp_ntz, sex string, edit_dttm timestamp_ntz",
)

# One row per provider or scheduling template; unique staff_id.
STAFF = Table(
    "staff",
    """staff_id bigint, last_name string, first_name string, specialty string, fac_id bigint,
    is_template int""",
)

# One row per research vocabulary concept, with its outgoing relationships; unique concept_id.
CONCEPT = Table(
    "concept",
    """concept_id bigint, vocabulary_id string, concept_code string, concept_name string,
    domain_id string, standard_concept string, invalid_reason string,
    links array<struct<target_id bigint, relationship_id string, invalid_reason string>>""",
)

MART_SOURCES = (
    PATIENT,
    SCHEDULE_REV,
    VW_SCHEDULE,
    CHARGE,
    PHARM_ADM,
    CLINICAL_ORDERS,
    OBS_REQ,
    CPT,
    PROC_DIM,
    DRUG,
    DRUG_CODE_MAPPING,
    CODE_BOOK,
)
RESEARCH_SOURCES = (OBS_RESULT, DEMOGRAPHICS, STAFF, CONCEPT)
SOURCE_TABLES = {table.name: table for table in MART_SOURCES + RESEARCH_SOURCES}
