"""Constants for the three message envelope formats used to publish plan changes.

*Full* events contain the whole plan and use one topic per operation. *Compact* events share a topic
and contain a subset of fields. *Queue* messages put or delete a document in the search index.
"""

SOURCE_SERVICE = "plan-api"

PLANS_TOPIC = "benefits.plans"
SERVICES_TOPIC = "benefits.services"
ANALYTICS_TOPIC = "benefits.analytics"
COMPACT_TOPICS = (PLANS_TOPIC, SERVICES_TOPIC, ANALYTICS_TOPIC)

# Map each topic, event type and message type to its change operation.
FULL_TOPIC_OPERATIONS = {
    "plan-created": "create",
    "plan-updated": "update",
    "plan-deleted": "delete",
}
COMPACT_TYPE_OPERATIONS = {
    "plan.created": "create",
    "plan.updated": "update",
    "plan.deleted": "delete",
}
QUEUE_TYPE_OPERATIONS = {"PUT": "update", "DELETE": "delete"}
