"""Schema of an enrollment export."""

# Maps each column to its accepted export headers. If a file has both completion
# headers, their values are coalesced in the order listed.
COLUMN_HEADERS = {
    "username": ("Username",),
    "branch": ("Branch Name",),
    "company": ("company_name",),
    "email": ("Email",),
    "first_name": ("First Name",),
    "job_title": ("job_title",),
    "last_name": ("Last Name",),
    "sfdc_type": ("sfdc_user_type",),
    "last_access": ("User Last Access Date",),
    "course": ("Course title",),
    "completion_date": ("Completion Date", "Course Last Access Date"),
    "enrollment_date": ("Enrollment Date",),
    "status": ("Course Enrollment Status",),
    "final_score": ("Final Score",),
    "progress": ("Course Progress (%)",),
    "mobile": ("Training Material Access from Mobile App",),
    "user_status": ("status",),
}

EXPORT_COLUMNS = tuple(COLUMN_HEADERS)
HEADER_TO_COLUMN = {
    header: column for column, headers in COLUMN_HEADERS.items() for header in headers
}
REQUIRED_COLUMNS = (
    "completion_date",
    "course",
    "email",
    "enrollment_date",
    "last_access",
    "username",
)
TIMESTAMP_COLUMNS = ("last_access", "completion_date", "enrollment_date")

# Enrollment statuses used by the reports. Matching is case-sensitive.
COMPLETED = "Completed"
IN_PROGRESS = "In Progress"
ENROLLED = "Enrolled"

# Placeholders left when an upstream tool converts a null company or job title to a string.
PLACEHOLDERS = ("", "nan", "None")
